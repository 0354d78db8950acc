-- The holder of each account with an entry at BR1.
SELECT name FROM accounts SEMI JOIN txns ON txns.acid = accounts.acid AND txns.brid = 'BR1'
