-- uses: centre_static_table, network_static_table
SELECT 'centre' AS table_name, column_name, value
FROM centre_static_table UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    gender, race, admission_type, insurance, discharge_location, anchor_year_group
))
UNION ALL
SELECT 'network', column_name, value
FROM network_static_table UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    gender, age, ethnicity, hospitaladmitsource, unitdischargelocation
))
