"""Schema-agnostic DataFrame operators the warehouse jobs are composed from."""
