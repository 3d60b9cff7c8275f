-- Name and age of each staff row packed into a text map.
SELECT username, MAP(['employee_name', 'age'], [employee_name, CAST(age AS VARCHAR)]) AS "values" FROM staff
