SELECT
    int_req,
    nested_struct.str AS outer_str,
    nested_struct.inner_struct.str AS inner_str,
    nested_struct.inner_struct.int_null AS inner_int
FROM all_types
WHERE nested_struct.inner_struct.bl AND nested_struct.int_null > 0
