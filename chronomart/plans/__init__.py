"""Order warehouse jobs: loads, reports, checks and analyses."""
