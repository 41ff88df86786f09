SELECT student_id, twitter, instagram FROM students WHERE coalesce(twitter, instagram) IS NOT NULL
