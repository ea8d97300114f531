"""Read-only analyses of grades, deliveries and rankings, implemented as DataFrame transformations."""
