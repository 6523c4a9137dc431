-- The history, with its tracked values as one list.
SELECT *, $compared_17 AS compared FROM user_history
