-- The rows of the account feed that keep every account rule but key uniqueness.
SELECT acid, name, address, brid, pid, doo, cbalance, ubalance, status, feed_no
FROM ${read_account_feed}
WHERE acid IS NOT NULL AND length(name) <= 40 AND length(address) <= 50
  AND doo IS NOT NULL AND NOT bad_cbalance AND NOT bad_ubalance
  AND status IN ('O', 'I', 'C')
  AND brid IN (SELECT brid FROM branches)
  AND pid IN (SELECT pid FROM products)
