-- The four derived features from measures that are finite or null.
if(isfinite(convex_area - area), convex_area - area, NULL) AS convex_gap,
if(isfinite(major_axis_length - minor_axis_length), major_axis_length - minor_axis_length, NULL)
    AS axis_length_diff,
if(isfinite(area / nullif(convex_area, 0)), area / nullif(convex_area, 0), NULL)
    AS area_convex_ratio,
if(isfinite(perimeter / nullif(equiv_diameter, 0)), perimeter / nullif(equiv_diameter, 0), NULL)
    AS perimeter_diameter_ratio
