-- The snapshot rows that count, with their tracked values as one list.
SELECT *, $compared_17 AS compared FROM user_snapshots WHERE $counting_row
