"""Route network analysis. Flights are aggregated to routes first, so graph size depends on the airport count."""
