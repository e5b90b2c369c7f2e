"""Input readers, output writers and table management on shared storage."""
