SELECT count(*) AS passing FROM (
  SELECT student_id FROM grade_lists GROUP BY 1
  HAVING count(grade) > 0 AND min(grade) >= 4 AND sum(grade) // count(grade) >= 5.75)
