-- The patient table as delivered.
SELECT * FROM patient
