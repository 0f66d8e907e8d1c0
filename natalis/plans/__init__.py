"""Jobs that compose the operators into the warehouse's builds and reports."""
