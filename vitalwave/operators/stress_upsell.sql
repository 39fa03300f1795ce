-- Reactive subjects not enrolled in the programme.
-- depends: stress_patterns
SELECT subject_id, max_stress_index, stress_profile_type FROM stress_patterns p
WHERE max_stress_index > 0.7
  AND NOT EXISTS (SELECT 1 FROM program_members m WHERE m.subject_id IS NOT NULL AND m.subject_id = p.subject_id)
