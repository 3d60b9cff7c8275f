-- Names, age plus one and whether older than 21.
SELECT username, employee_name AS name, age + 1 AS age_next, age > 21 AS over_21 FROM staff
