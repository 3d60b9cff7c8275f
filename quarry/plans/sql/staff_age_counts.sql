-- Staff per age; null ages form one group.
SELECT age, count(*) AS count FROM staff GROUP BY age
