"""Generic DataFrame operators used by the domain jobs in ``rackhouse.plans``."""
