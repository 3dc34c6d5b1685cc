-- Flipping the sign bit of the low bits and subtracting it reads them as two's complement.
SELECT
    int_req,
    (xor(int_null & 4294967295, 2147483648) - 2147483648)::INTEGER AS int_null,
    [
        CASE WHEN e IS NOT NULL
            THEN {'i': (xor(e.i & 4294967295, 2147483648) - 2147483648)::INTEGER}
        END
        FOR e IN int_struct_arr
    ] AS int_struct_arr,
    CASE WHEN nested_struct IS NOT NULL THEN {
        'inner_struct': CASE WHEN nested_struct.inner_struct IS NOT NULL THEN {
            'int_null': (xor(nested_struct.inner_struct.int_null & 255, 128) - 128)::TINYINT,
            'str': nested_struct.inner_struct.str,
            'bl': nested_struct.inner_struct.bl
        } END,
        'str': nested_struct.str,
        'int_null': (xor(nested_struct.int_null & 65535, 32768) - 32768)::SMALLINT
    } END AS nested_struct
FROM all_types
