"""Column expressions shared by the jobs: cleaning rules, JSON leaf readers,
season arithmetic and SQL literal rendering. All but accent folding stay
JVM-side and inside whole-stage code generation."""
