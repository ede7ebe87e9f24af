WITH numbered AS (SELECT *, yearmonth // 100 * 12 + yearmonth % 100 AS month_no FROM month_counts),
gains AS (
    SELECT this.yearmonth, this.product_id, this.rating_count, coalesce(earlier.rating_count, 0) AS previous_count,
        this.rating_count - previous_count AS gain
    FROM numbered this
    LEFT JOIN numbered earlier ON earlier.product_id = this.product_id AND earlier.month_no = this.month_no - 1
)
SELECT yearmonth, row_number() OVER (PARTITION BY yearmonth ORDER BY gain DESC, product_id)::INT AS pos, * EXCLUDE (yearmonth)
FROM gains
WHERE gain > 0
QUALIFY pos <= 20
