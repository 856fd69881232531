"""Column expressions.  Everything here builds a Column from Columns, so it
stays inside whole-stage code generation and works on streaming inputs."""

from tessera.functions.scalar import *
