-- The inactive accounts.
SELECT acid, name, status FROM accounts WHERE status = 'I'
