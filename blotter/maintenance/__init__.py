"""Table maintenance jobs that validate, repair, load, publish and correct records.

All writes go through ``VersionedTable``, so a job can be interrupted at any point and safely rerun.
"""
