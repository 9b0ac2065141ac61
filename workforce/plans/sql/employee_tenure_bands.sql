-- Each fact row with its tenure band.
SELECT snapshot_id, YearsAtCompany,
  CASE WHEN YearsAtCompany <= 0 THEN '<1 year' WHEN YearsAtCompany <= 2 THEN '1-2 years' WHEN YearsAtCompany <= 5 THEN '3-5 years' WHEN YearsAtCompany <= 10 THEN '6-10 years' ELSE '10+ years' END AS tenure_band
FROM wh_fact_snapshot
