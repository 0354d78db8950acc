-- Accounts grouped by holder.
SELECT min(acid) AS customer_id, first(name ORDER BY acid) AS name, first(address ORDER BY acid) AS address,
       count(*) AS account_count, count(*) FILTER (status = 'O') AS open_accounts,
       sum(cbalance) AS total_balance, min(doo) AS first_opened
FROM ${account_holders}
GROUP BY who, place, CASE WHEN '' IN (who, place) THEN acid END
