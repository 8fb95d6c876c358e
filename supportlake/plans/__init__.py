"""The helpdesk tables and reports, composed from functions and operators.

All plan functions are pure ``DataFrame -> DataFrame`` transforms; storing is
left to ``plans.refresh`` and the job functions in ``supportlake.jobs``.
"""
