SELECT
    int_req,
    a,
    b,
    try_cast(a::HUGEINT + b AS BIGINT) AS added,
    try_cast(a::HUGEINT - b AS BIGINT) AS subtracted,
    try_cast(a::HUGEINT * b AS BIGINT) AS multiplied,
    try_cast(-(a::HUGEINT) AS BIGINT) AS negated,
    a / nullif(b, 0) AS quotient,
    (a::HUGEINT % nullif(b, 0))::BIGINT AS remainder,
    a & b AS and_bits,
    a | b AS or_bits,
    xor(a, b) AS xor_bits,
    ~a AS not_bits,
    -- The low 61 bits, read as two's complement, times eight.
    (xor(a & ((1::BIGINT << 61) - 1), 1::BIGINT << 60) - (1::BIGINT << 60)) * 8 AS shifted_left,
    a >> 3 AS shifted_right
FROM (SELECT int_req, int_null AS a, nested_struct.int_null AS b FROM all_types)
