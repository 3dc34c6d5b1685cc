WITH totals AS (
    SELECT
        len(friends)::INTEGER AS friend_count,
        sum(num) AS total_num,
        sum(num * bignum) AS total_product,
        (sum(bignum) * 100000)::HUGEINT AS units,
        nullif(count(bignum), 0) AS terms,
        count(*) FILTER (abs(round(num * bignum, 2)) >= 100000) AS overflow_rows
    FROM persons
    GROUP BY friend_count
)
SELECT
    friend_count,
    total_num,
    total_product,
    ((units // terms + if(abs(units % terms) * 2 >= terms, sign(units), 0)) * 0.00001)
        ::DECIMAL(10, 5) AS mean_bignum,
    overflow_rows
FROM totals
