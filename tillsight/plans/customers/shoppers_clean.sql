-- Cleaned customer dimension with age at 2022-12-31 and bands.
WITH x AS (
  SELECT customer_id,
         CASE WHEN lower(trim(gender)) IN ('f', 'female') THEN 'Female'
              WHEN lower(trim(gender)) IN ('m', 'male') THEN 'Male'
              WHEN gender IS NULL OR trim(gender) = '' THEN NULL ELSE 'Other' END AS gender,
         CASE WHEN birth_date = DATE '1900-01-01' THEN NULL ELSE birth_date END AS birth_date,
         income, occupation, customer_segment, home_city, signup_date
  FROM shoppers
),
y AS (
  SELECT *, CAST(2022 - year(birth_date)
                 - CASE WHEN (12, 31) < (month(birth_date), day(birth_date)) THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM x
)
SELECT customer_id, gender, birth_date, age,
       CASE WHEN age >= 65 THEN '65+' WHEN age >= 55 THEN '55-64' WHEN age >= 45 THEN '45-54'
            WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34' WHEN age >= 18 THEN '18-24' END AS age_band,
       income,
       CASE WHEN income >= 100000 THEN '100000+' WHEN income >= 50000 THEN '50000-99999'
            WHEN income >= 25000 THEN '25000-49999' WHEN income IS NOT NULL THEN 'under 25000' END AS income_band,
       occupation, customer_segment, home_city, signup_date
FROM y
