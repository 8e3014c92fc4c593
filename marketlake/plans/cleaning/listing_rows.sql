SELECT 'apartments' AS kind, snapshot_date, slug FROM apartment_listings
UNION ALL
SELECT 'plots', snapshot_date, slug FROM plot_listings
