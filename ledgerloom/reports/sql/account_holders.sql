-- The accounts with name and address in lower case and single-spaced.
SELECT *, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS who,
       trim(regexp_replace(lower(address), ' +', ' ', 'g'), ' ') AS place
FROM accounts
