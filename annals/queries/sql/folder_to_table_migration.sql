FROM ($migrated)
