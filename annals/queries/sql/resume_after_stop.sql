WITH delivered AS ($counted) FROM ($after_pending_runs)
