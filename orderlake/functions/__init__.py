"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from orderlake.functions.expressions import *
