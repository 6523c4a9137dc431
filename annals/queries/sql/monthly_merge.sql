FROM ($after_next_run)
