WITH cleaned AS (${clean_specimens}) SELECT * FROM (${split_profile})
