-- Every entry with the region of its branch.
SELECT txns.*, rid FROM txns LEFT JOIN branches USING (brid)
