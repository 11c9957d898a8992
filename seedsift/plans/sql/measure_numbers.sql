-- The first number in each of the 16 text measures.
list_filter(
    [TRY_CAST(regexp_extract(COLUMNS(${measure_names}), ${number_pattern}) AS DOUBLE)],
    lambda number: isfinite(number)
)[1]
