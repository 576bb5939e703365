-- Raw stove labels, their cleaned names, display names and display order.
WITH s AS (SELECT DISTINCT q502 FROM hh_stoves), c AS (
    SELECT q502, CASE WHEN q502 LIKE '%Kero%' THEN 'Kerosene' ELSE regexp_replace(q502, ' stove', '') END AS cleaned
    FROM s
)
SELECT q502, cleaned,
       CASE cleaned WHEN 'Electric cooking' THEN 'Electric' WHEN 'LPG' THEN 'LPG' WHEN 'Biogas' THEN 'Biogas'
                    WHEN 'Kerosene' THEN 'Kerosene' WHEN 'Solid-fuel' THEN 'Biomass' END AS display,
       CAST(CASE cleaned WHEN 'Electric cooking' THEN 1 WHEN 'LPG' THEN 2 WHEN 'Biogas' THEN 3
                    WHEN 'Kerosene' THEN 4 WHEN 'Solid-fuel' THEN 5 END AS INTEGER) AS display_rank
FROM c
