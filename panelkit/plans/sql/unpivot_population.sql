SELECT lsoa_code, 'M' AS sex, 0 AS age_lower, CAST(m0 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 5 AS age_lower, CAST(m5 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 10 AS age_lower, CAST(m10 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 15 AS age_lower, CAST(m15 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 20 AS age_lower, CAST(m20 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 25 AS age_lower, CAST(m25 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 30 AS age_lower, CAST(m30 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 35 AS age_lower, CAST(m35 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 40 AS age_lower, CAST(m40 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 45 AS age_lower, CAST(m45 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 50 AS age_lower, CAST(m50 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 55 AS age_lower, CAST(m55 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 60 AS age_lower, CAST(m60 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 65 AS age_lower, CAST(m65 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 70 AS age_lower, CAST(m70 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 75 AS age_lower, CAST(m75 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 80 AS age_lower, CAST(m80 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'M' AS sex, 85 AS age_lower, CAST(m85 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 0 AS age_lower, CAST(f0 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 5 AS age_lower, CAST(f5 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 10 AS age_lower, CAST(f10 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 15 AS age_lower, CAST(f15 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 20 AS age_lower, CAST(f20 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 25 AS age_lower, CAST(f25 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 30 AS age_lower, CAST(f30 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 35 AS age_lower, CAST(f35 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 40 AS age_lower, CAST(f40 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 45 AS age_lower, CAST(f45 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 50 AS age_lower, CAST(f50 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 55 AS age_lower, CAST(f55 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 60 AS age_lower, CAST(f60 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 65 AS age_lower, CAST(f65 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 70 AS age_lower, CAST(f70 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 75 AS age_lower, CAST(f75 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 80 AS age_lower, CAST(f80 AS INTEGER) AS population FROM areas
UNION ALL SELECT lsoa_code, 'F' AS sex, 85 AS age_lower, CAST(f85 AS INTEGER) AS population FROM areas
