SELECT int_req, big_nums.lo AS lo, big_nums.hi AS hi FROM all_types
