"""Current-state, point-in-time and change history queries over the shop tables."""
