-- uses: daily_apartments
WITH calls AS (
    SELECT
        slug, snapshot_date, left(description, 3000) AS excerpt, square, price_usd, m2_price,
        max(reply_id) FILTER (reply IS NOT NULL) AS answer_id
    FROM model_replies
    JOIN daily_apartments USING (slug, snapshot_date)
    WHERE kind = 'apartments'
    GROUP BY ALL
)
SELECT
    this.slug, this.snapshot_date,
    min(earlier.snapshot_date) AS reuse_from,
    arg_min(earlier.answer_id, earlier.snapshot_date) AS reuse_reply_id
FROM calls AS this
LEFT JOIN calls AS earlier
    ON earlier.slug = this.slug AND earlier.snapshot_date < this.snapshot_date
    AND earlier.answer_id IS NOT NULL
    AND earlier.excerpt IS NOT DISTINCT FROM this.excerpt
    AND earlier.square IS NOT DISTINCT FROM this.square
    AND earlier.price_usd IS NOT DISTINCT FROM this.price_usd
    AND earlier.m2_price IS NOT DISTINCT FROM this.m2_price
GROUP BY ALL
