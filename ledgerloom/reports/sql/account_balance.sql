-- The holder and balance of account 101.
SELECT acid, name, cbalance FROM accounts WHERE acid = 101
