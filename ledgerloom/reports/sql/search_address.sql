-- Holders with Mumbai in their address, in any case.
SELECT name FROM accounts WHERE contains(lower(address), 'mumbai')
