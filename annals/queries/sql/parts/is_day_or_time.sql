-- A condition on the field f.
regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
AND coalesce(try_cast(f[:10] AS DATE) >= DATE '0001-01-01', false)
