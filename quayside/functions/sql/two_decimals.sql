-- A number scaled by 100, rounded half to even and scaled back.
round_even({{ finite_number($1) }} * 100, 0) / 100
