FROM ($spliced)
