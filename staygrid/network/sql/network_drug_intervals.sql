-- uses: network_cohort, network_drug_orders
SELECT DISTINCT stay_id, treatment,
       floor(greatest(start_offset, 0) / 60)::INT AS start_bin,
       floor(least(end_offset, unitdischargeoffset) / 60)::INT AS end_bin
FROM network_drug_orders JOIN network_cohort USING (stay_id)
WHERE start_bin <= end_bin
