FROM ($legacy_merge)
