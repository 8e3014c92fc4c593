-- uses: daily_apartments
SELECT *, price_usd / square AS sqm_price
FROM daily_apartments
WHERE square > 0 AND sqm_price > 300 AND sqm_price < 2500
