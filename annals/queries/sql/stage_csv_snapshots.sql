FROM ($staged_records)
