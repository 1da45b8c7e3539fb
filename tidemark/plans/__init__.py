"""Plans: whole extract runs built from the operators (export, resume, replay, delivery)."""
