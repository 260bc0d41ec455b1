"""Table writers and lineage cutting."""
