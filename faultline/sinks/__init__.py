"""Writers: staging appends, table replacement, CSV reports, audit history."""
