-- The rows of the account feed that fit the account types and widths.
SELECT * EXCLUDE (bad_doo, bad_cbalance, bad_ubalance)
FROM ${read_account_feed}
WHERE (bad_doo OR bad_cbalance OR bad_ubalance OR length(name) > 40 OR length(address) > 50
       OR length(brid) > 3 OR length(pid) > 2 OR length(status) > 1) IS NOT TRUE
