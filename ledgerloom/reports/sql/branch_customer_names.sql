-- The distinct names among those who transacted at BR1.
SELECT DISTINCT name FROM ${branch_customers}
