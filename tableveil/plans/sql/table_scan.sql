-- Every row and column of encounters, unchanged.
SELECT * FROM encounters
