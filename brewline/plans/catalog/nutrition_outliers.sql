-- Amounts more than six median absolute deviations from the median of their peers.
WITH centred AS (
    SELECT *, median(amount::BIGINT) OVER (PARTITION BY size, milk, whip, field_name) AS peer_median
    FROM (SELECT id, size, milk, whip, calories, sodium_mg, caffeine_mg FROM coffee_products)
        UNPIVOT (amount FOR field_name IN (calories, sodium_mg, caffeine_mg))
)
SELECT id, field_name, amount, peer_median,
    median(abs(amount - peer_median)) OVER peers AS peer_deviation
FROM centred
WINDOW peers AS (PARTITION BY size, milk, whip, field_name)
QUALIFY count(*) OVER peers >= 5 AND peer_deviation > 0
    AND abs(amount - peer_median) > 6 * peer_deviation
