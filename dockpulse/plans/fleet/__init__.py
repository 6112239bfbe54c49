"""Fleet operations: live station status, station search and bike rebalancing."""
