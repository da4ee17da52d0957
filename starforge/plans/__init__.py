"""Jobs: cleaning, dimensions, the star build, reports, landed-file handling, staging and export."""
