SELECT 'admissions' AS table_name, column_name, value
FROM admissions UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    admission_type, admission_location, discharge_location, insurance, language, marital_status, race,
    gender, anchor_year_group
))
UNION ALL
SELECT 'unit_patient', column_name, value
FROM unit_patient UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    gender, ethnicity, hospitaladmitsource, unitdischargelocation
))
