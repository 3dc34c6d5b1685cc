WITH results AS (
    SELECT
        int_req,
        coalesce(isnan(flt), false) AS not_a_number,
        abs(x) AS magnitude,
        floor(x) AS rounded_down,
        round(x) AS rounded,
        sign(x)::DOUBLE AS sign_of,
        CASE WHEN x < -1 THEN -1 WHEN x > 1 THEN 1 ELSE x END AS clamped,
        sqrt(CASE WHEN x >= 0 THEN x END) AS root,
        pow(x, 3) AS cubed,
        exp(x) AS exponential,
        log10(CASE WHEN x > 0 THEN x END) AS log_ten,
        log2(CASE WHEN x > 0 THEN x END) AS log_two,
        x * pi() AS times_pi,
        sin(x) AS sine,
        cos(x) AS cosine,
        tan(x) AS tangent,
        asin(CASE WHEN abs(x) <= 1 THEN x END) AS arc_sine,
        acos(CASE WHEN abs(x) <= 1 THEN x END) AS arc_cosine,
        atan(x) AS arc_tangent,
        sinh(x) AS hyp_sine,
        cosh(x) AS hyp_cosine,
        tanh(x) AS hyp_tangent
    FROM (SELECT int_req, flt, CASE WHEN isfinite(flt) THEN flt END AS x FROM all_types)
)
SELECT
    int_req,
    not_a_number,
    if(
        isfinite(COLUMNS(* EXCLUDE (int_req, not_a_number))),
        COLUMNS(* EXCLUDE (int_req, not_a_number)) + 0.0,
        NULL
    )
FROM results
