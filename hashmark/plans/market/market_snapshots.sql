-- The entries of all accepted snapshots of the three feeds.
-- uses: adp_feed_csv, adp_feed_keyed, adp_feed_grouped
SELECT 'csv' AS source, * FROM adp_feed_csv
UNION ALL SELECT 'keyed', * FROM adp_feed_keyed
UNION ALL SELECT 'grouped', * FROM adp_feed_grouped
