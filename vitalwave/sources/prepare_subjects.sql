-- Typed subject rows; the last surviving line of a subject wins.
WITH raw AS (
    SELECT row_number() OVER () AS ord, info AS subject_id,
           trim(replace(age, '*', '')) AS a,
           trim(replace(height_cm, '*', '')) AS h,
           trim(replace(weight_kg, '*', '')) AS w,
           upper(trim(gender)) AS gender,
           TRY_CAST(try_strptime(trim(enrollment_date), '%Y-%m-%d') AS DATE) AS enrollment_date
    FROM subject_info
), typed AS (
    SELECT ord, subject_id,
           CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS age,
           TRY_CAST(w AS DOUBLE) AS weight_kg,
           TRY_CAST(h AS DOUBLE) AS height_cm,
           gender, enrollment_date
    FROM raw
)
SELECT subject_id,
       CASE WHEN starts_with(subject_id, 'S') THEN 'V1' ELSE 'V2' END AS cohort,
       age, weight_kg, height_cm,
       weight_kg / pow(height_cm / 100.0::DOUBLE, 2) AS bmi,
       gender, enrollment_date
FROM typed
WHERE subject_id IS NOT NULL AND age IS NOT NULL AND weight_kg IS NOT NULL AND height_cm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY ord DESC) = 1
