SELECT lsoa_code, (3 * households_previous + 9 * households_current) / 12.0 AS households_interpolated FROM areas
