-- Subjects per cohort and gender with age and BMI ranges.
-- depends: prepare_subjects
SELECT cohort, gender, count(*)::BIGINT AS subjects, min(age) AS min_age, max(age) AS max_age, avg(age) AS avg_age,
       min(bmi) AS min_bmi, max(bmi) AS max_bmi, avg(bmi) AS avg_bmi
FROM prepare_subjects GROUP BY cohort, gender
