"""Pipeline plans: the warehouse layout and the jobs that load, gate and publish."""
